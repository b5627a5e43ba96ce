"""Jobs that write to the warehouse: feed loads, model builds, snapshots and the full refresh."""
