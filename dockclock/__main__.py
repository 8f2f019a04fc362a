"""Entry point for ``python -m dockclock`` and ``spark-submit``."""

from dockclock.cli import main

if __name__ == "__main__":
    main()
