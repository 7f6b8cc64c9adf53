from credlens.cli import main

raise SystemExit(main())
