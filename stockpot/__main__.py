"""Entry point for ``python -m stockpot`` and ``spark-submit``."""

from stockpot.cli.main import main

if __name__ == "__main__":
    main()
