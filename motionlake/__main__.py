"""Entry point for ``python -m motionlake`` and for ``spark-submit``."""

from motionlake.cli import main

if __name__ == "__main__":
    main()
