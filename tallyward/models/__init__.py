"""Models for risk scoring, demand forecasting, ratings, segmentation and comment topics."""
