from curbstats.jobs import main

raise SystemExit(main())
