"""ML models trained on warehouse data: segmentation, pricing, cancellations and demand."""
