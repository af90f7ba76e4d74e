"""Recipe change tracking: current versions, history, edits, arrival order and url changes."""
