"""Accepted values for the coded columns of the fact table."""

# The annual statement lines that make up general liability.
GL_LINES = ("171", "172", "181", "182")

POLICY_TYPES = ("MONO", "PKG")
FEED_STATUSES = ("OPEN", "CLSD", "REOP")
CLAIM_STATUSES = ("O", "C", "R")
SUBLINES = ("GL-PO", "GL-PC")
COVERAGES = ("OCC", "CM")
POLICY_SIZES = ("MICRO", "SMALL", "MEDIUM", "LARGE", "JUMBO")
LOSS_SIZES = tuple(str(band) for band in range(12))
QUARTERS = (1, 2, 3, 4)

# Size-of-loss band for claims with expenses but no indemnity.
EXPENSE_ONLY_SIZE = "0"
