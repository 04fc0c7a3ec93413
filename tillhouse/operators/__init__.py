"""Generic DataFrame operators that contain no retail-specific logic and write no tables."""
