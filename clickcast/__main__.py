from clickcast.cli import main

raise SystemExit(main())
