"""Entry point for ``python -m candlemill``, also usable as the script for ``spark-submit``."""

from candlemill.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
