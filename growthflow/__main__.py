"""Entry point for ``python -m growthflow`` and ``spark-submit``."""

from growthflow.cli import main

if __name__ == "__main__":
    main()
