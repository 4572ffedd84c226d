"""Entry point for ``python -m ranktide`` and ``spark-submit``."""

from ranktide.cli import main

if __name__ == "__main__":
    main()
