"""The silver layer: cleansed, typed tables with one row per declared grain key."""
