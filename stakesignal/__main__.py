from stakesignal.cli import main

raise SystemExit(main())
