"""``python -m requestflow <command> ...``: the scheduled jobs from the command line."""

import sys

from requestflow.plans.cli import main

sys.exit(main())
