"""Timing constants shared by the streaming jobs and their batch audits."""

# Trigger interval between micro-batches.
BATCH_SECONDS = 30
# Duration of a streaming window.
WINDOW_SECONDS = 600
# Watermark delay: a window is final once the latest event is this far past its end.
LATENESS_SECONDS = 600
# Maximum inactivity gap within a burst or a session.
SESSION_GAP_SECONDS = 600
