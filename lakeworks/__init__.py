"""lakeworks: DataFrame-native jobs for a small financial data lake, election and
health-indicator analytics, classifier training and evaluation, principal
components, and image preparation and edge detection, all expressed as
Spark plans that scale with the input tables."""

from lakeworks.session import build_session, checkpoint_root, lake_root

__all__ = ["build_session", "checkpoint_root", "lake_root"]
