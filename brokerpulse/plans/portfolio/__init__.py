"""The life-insurance portfolio: scorecards, roll-ups and trends of broker groups."""
