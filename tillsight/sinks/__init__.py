"""Writers for result folders: plain lines, tuple text, CSV and JSON lines."""
