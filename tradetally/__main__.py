from tradetally.cli import main

raise SystemExit(main())
