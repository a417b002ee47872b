"""churnwise: customer-retention analytics on Spark.

Turns order, support-ticket, clickstream, campaign and service-log tables into
point-in-time customer features, churn scores with plain-language reasons,
model training and evaluation, distribution-drift reports and monitoring
rollups. Every operator is a ``DataFrame -> DataFrame`` function built from
Spark SQL expressions, so Catalyst plans, prunes and distributes the work.
"""

from churnwise.config import FEATURES

__all__ = ["FEATURES"]
