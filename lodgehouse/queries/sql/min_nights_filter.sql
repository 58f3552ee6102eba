SELECT * FROM ${latest_bookings} WHERE nights_booked >= 2
