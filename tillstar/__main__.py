from tillstar.cli import main

raise SystemExit(main())
