"""Jobs that publish to topics and inspect their contents."""
