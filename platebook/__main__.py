"""Entry point for ``python -m platebook`` and ``spark-submit``."""

from platebook.cli import main

if __name__ == "__main__":
    main()
