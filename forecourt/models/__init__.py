"""Models trained on sales history: pricing, demand, segmentation and recommendations."""
