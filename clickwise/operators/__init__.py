"""Reports over ad events and taxi trips, as lazy DataFrame functions."""
