"""Composed jobs: RFM segmentation, clustering and the whole pipeline."""
