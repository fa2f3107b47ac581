"""Rating and billing of phone call logs on Spark.

Raw logs are validated, split into call lines, priced on a per-second or
per-minute tariff, totalled per dialled number and billed with the smallest
number waived. Everything is a DataFrame operator made of Spark's built-in
functions; see ``callrate.operators`` for the operators, ``callrate.plans``
for ready-made jobs over the input tables and ``callrate.streaming`` for the
streaming and resumable jobs.
"""

from callrate.functions.pricing import STANDARD_TARIFF, Tariff
from callrate.operators.billing import bill_call_logs

__all__ = ["STANDARD_TARIFF", "Tariff", "bill_call_logs"]
