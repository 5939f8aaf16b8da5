import sys

from clicktide.cli import main

sys.exit(main())
