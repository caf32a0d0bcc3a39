"""Entry point for ``python -m votetrail`` and ``spark-submit votetrail/__main__.py``."""

from votetrail.cli import main

raise SystemExit(main())
