"""Writers of the segmentation: ordered CSV export and versioned publishing."""

from segmint.sinks.export import export_csv, read_exported_csv

__all__ = ["export_csv", "read_exported_csv"
           ]
