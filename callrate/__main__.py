import sys

from callrate.plans.app import main

sys.exit(main())
