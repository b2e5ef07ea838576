"""Statistical baselines for demand forecasts and inspection lot rejections."""
