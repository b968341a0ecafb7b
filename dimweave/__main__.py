"""Entry point for ``python -m dimweave`` and ``spark-submit``."""

from dimweave.cli import main

if __name__ == "__main__":
    main()
