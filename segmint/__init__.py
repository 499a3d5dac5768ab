"""segmint: customer segmentation on Spark.

From a table of shop invoice lines the package cleans the lines, measures each
customer's recency, frequency and monetary value (RFM), scores them by exact
quintiles, names a behavioural segment, clusters the scaled RFM values with
k-means (k given or found at the elbow of the cost curve) and publishes the
result.  Every step is a DataFrame function; nothing but bounded summaries
(quantile edges, centroids, bucket counts) reaches the Spark driver.

The main entry points::

    from segmint import read_invoice_lines, run_segmentation, rfm_segments
"""

from segmint.config import DEFAULT_ROLES, Roles
from segmint.operators.cleaning import clean_transactions
from segmint.plans.rfm import rfm_segments
from segmint.plans.segmentation import run_segmentation
from segmint.sources.transactions import read_invoice_lines

__all__ = ["Roles", "DEFAULT_ROLES", "clean_transactions", "read_invoice_lines",
           "rfm_segments", "run_segmentation"]
