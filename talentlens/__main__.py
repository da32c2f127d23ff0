"""CLI entry point for ``python -m talentlens`` and spark-submit."""

from talentlens.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
