"""Identity resolution: group installs by handset and find installs linked to test units."""
