"""First-activation analytics on Spark: a device counts as sold on the first day it is seen."""

__version__ = "0.1.0"
