SELECT * FROM typed_bookings
