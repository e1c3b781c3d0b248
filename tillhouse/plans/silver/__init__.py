"""Raw data cleaning and silver table maintenance."""
