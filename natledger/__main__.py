from natledger.cli import main

raise SystemExit(main())
