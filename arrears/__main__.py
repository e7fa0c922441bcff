"""Entry point for ``python -m arrears`` and ``spark-submit``."""

from arrears.cli import main

if __name__ == "__main__":
    main()
