"""Publish weather service responses to the topic as messages, and monitor the health of that pipeline."""
