"""CLI entry point for ``python -m airweft`` and ``spark-submit``."""

from airweft.cli import main

raise SystemExit(main())
