"""Models trained on warehouse data: demand forecasting, segmentation, categorisation, bundles and cross-selling."""
