"""Models trained on event data: prediction, segmentation, recommendation and session gap estimation."""
