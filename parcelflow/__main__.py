"""Entry point for ``python -m parcelflow`` and ``spark-submit``."""

from parcelflow.cli import main

if __name__ == "__main__":
    main()
