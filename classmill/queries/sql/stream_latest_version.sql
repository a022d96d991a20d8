-- include latest_version
