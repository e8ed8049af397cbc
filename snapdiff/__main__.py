from snapdiff.cli import main

raise SystemExit(main())
