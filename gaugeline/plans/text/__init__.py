"""Jobs that process the raw text folder."""
