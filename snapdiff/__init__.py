"""Reconcile two snapshots of a table with PySpark.

``diff`` finds what is in the replacement snapshot but not in the original; ``tally`` counts each key on both sides.
"""

from snapdiff.operators.counting import key_counts, tally
from snapdiff.operators.questions import diff, diff_all, differences

__all__ = ["diff", "diff_all", "differences", "key_counts", "tally"]
