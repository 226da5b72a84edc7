"""The entry point for ``python -m ratingspark`` and ``spark-submit``."""

from ratingspark.cli import main

if __name__ == "__main__":
    main()
