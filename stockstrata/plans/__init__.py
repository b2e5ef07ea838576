"""Jobs that build whole layers, in dependency order."""
