"""DataFrame operators of the segmentation job."""
