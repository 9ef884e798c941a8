"""Entry point for ``python -m activitymart`` and ``spark-submit``."""

from activitymart.cli import main

main()
