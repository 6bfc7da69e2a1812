"""A deterministic stand-in classifier, for exercising evaluation reports without a model.

For a true label ``l`` and ``v = unit_hash('pred', image_id)``, the stand-in predicts ``l``
when ``v >= 0.12`` and otherwise the wrong digit ``(l + 1 + floor(75 v)) mod 10``.  About 88% of
rows are right, the errors are spread over the other nine digits, and every engine that has
MD5 computes the same predictions, which makes evaluation reports checkable exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablelearn.functions.hashing import unit_hash

WRONG_SHARE = 0.12
WRONG_SPREAD = 75


def stand_in_prediction(label: Column, key: Column, salt: str = "pred") -> Column:
    v = unit_hash(salt, key)
    wrong = F.pmod(label + F.lit(1) + F.floor(v * F.lit(WRONG_SPREAD)).cast("int"), F.lit(10))
    return F.when(v >= F.lit(WRONG_SHARE), label).otherwise(wrong).cast("int")
