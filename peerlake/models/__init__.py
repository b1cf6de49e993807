"""Models of peer feedback and reviewer behaviour."""
