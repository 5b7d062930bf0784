"""Business reports. Each reads from a published warehouse or a directory of staged feeds."""
