"""Entry point for `python -m tillmine` and spark-submit."""

from tillmine.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
