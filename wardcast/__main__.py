from wardcast.cli import main

raise SystemExit(main())
