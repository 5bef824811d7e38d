-- include: _daily_sides
done AS (SELECT 1)
SELECT date, channelName, subChannelName, hotelCode, brand, bookings, roomNights, revenue FROM right_side
