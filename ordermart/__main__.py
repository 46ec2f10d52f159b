import sys

from ordermart.cli import main

sys.exit(main())
