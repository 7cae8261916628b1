from candlewick.cli import main

raise SystemExit(main())
