"""What every job runs on: the session, the cluster's file system and shared working space."""
