import sys

from fundspark.cli import main

sys.exit(main())
